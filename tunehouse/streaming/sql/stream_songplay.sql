-- uses: songplay_rows
SELECT * FROM songplay_rows
