SELECT * FROM past_findings
WHERE logged_at > (SELECT max(logged_at) FROM past_findings) - to_hours(31 * 24)
