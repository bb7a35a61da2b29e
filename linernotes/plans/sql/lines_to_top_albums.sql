-- uses: album_solutions
SELECT * EXCLUDE (origin) FROM album_solutions WHERE origin = 'any file' ORDER BY pos
