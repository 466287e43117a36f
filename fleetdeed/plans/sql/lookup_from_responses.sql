-- uses: lookup_runs
SELECT * EXCLUDE (run_no) FROM lookup_runs WHERE run_no = 1
