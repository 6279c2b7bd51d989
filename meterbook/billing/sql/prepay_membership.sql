WITH addresses AS (
    SELECT *, contact_email AS address, min(entry_no) OVER (PARTITION BY group_name) AS position
    FROM prepay_contacts
    QUALIFY row_number() OVER (PARTITION BY group_name ORDER BY entry_no DESC) = 1
),
active AS (
    SELECT DISTINCT invoice_month, base_project, group_name
    FROM $dated_memberships
    JOIN $billing_months ON month_no BETWEEN start_no AND end_no
    WHERE base_project IS NOT NULL
)
SELECT
    invoice_month,
    base_project,
    group_name,
    contact_email,
    coalesce(home, '') AS group_institution,
    coalesce(lower(managed) = 'yes', false) AS managed,
    count(*) OVER claimants AS group_count
FROM active
JOIN addresses USING (group_name)
LEFT JOIN $address_institutions USING (address)
WINDOW claimants AS (PARTITION BY invoice_month, base_project)
QUALIFY position = max(position) OVER claimants
