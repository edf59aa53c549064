SELECT * FROM $normalized
