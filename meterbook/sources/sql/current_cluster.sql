CASE cluster_name
    WHEN 'SITE' THEN 'stack'
    WHEN 'SITE-OCP' THEN 'ocp-prod'
    WHEN 'SITE-OCP-EDU' THEN 'academic'
    ELSE cluster_name
END
