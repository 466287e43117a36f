-- uses: search_results
SELECT * EXCLUDE (form) FROM search_results WHERE form = 'flat'
