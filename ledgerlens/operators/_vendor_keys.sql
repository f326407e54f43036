-- uses: L
SELECT * FROM (
    SELECT *, trim(regexp_replace(lower(vendor_name),
        '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS vendor_key
    FROM L
)
WHERE vendor_key <> '' AND vendor_key <> 'not applicable'
