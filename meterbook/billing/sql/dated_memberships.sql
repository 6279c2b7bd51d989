WITH spellings AS MATERIALIZED $month_spellings
SELECT group_name, base_project, starts.number AS start_no, ends.number AS end_no
FROM prepay_projects
JOIN spellings AS starts ON starts.text = start_month
JOIN spellings AS ends ON ends.text = end_month
