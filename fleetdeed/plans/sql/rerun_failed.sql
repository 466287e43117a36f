-- uses: lookup_runs
SELECT * FROM lookup_runs
QUALIFY rank() OVER (
    PARTITION BY call_id ORDER BY outcome = 'failed', if(outcome = 'failed', -run_no, run_no)) = 1
