-- The elements with a key that the landing table lacks.
SELECT *
FROM $elements ANTI JOIN landed_hours USING (locationtime, timezoneloc)
WHERE dt IS NOT NULL AND timezoneloc <> ''
