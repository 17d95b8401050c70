SELECT CAST(to_json(line) AS VARCHAR) AS json_line
FROM (SELECT * REPLACE (strftime(통보일자, '%Y-%m-%dT%H:%M:%S') AS 통보일자) FROM $project_rename) line
