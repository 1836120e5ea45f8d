-- uses: checked_responses
SELECT * FROM checked_responses WHERE verdict = 'ok'
