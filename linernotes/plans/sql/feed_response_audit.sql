-- uses: judged_responses
SELECT response_id, verdict,
    len([r FOR r IN results IF r IS NOT NULL])::INTEGER AS n_results,
    len(flatten([r.tombstone.albums FOR r IN results]))::INTEGER AS n_entries,
    next_url
FROM judged_responses
