SELECT * FROM $suspects
