-- uses: album_solutions
SELECT * EXCLUDE (origin) FROM album_solutions WHERE origin = 'graph' ORDER BY pos
