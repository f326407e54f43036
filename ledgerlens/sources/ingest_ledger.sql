-- uses: L
SELECT * FROM L
