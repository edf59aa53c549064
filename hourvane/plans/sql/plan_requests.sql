-- Coordinates so small or large that DuckDB writes an exponent are tested apart from this.
SELECT
    *, 'https://weather.invalid/history?lat=' || lat || '&lon=' || lon || '&dt=' || dt AS url
FROM $requests
