-- The files whose path names a feed and a valid period.
WITH paths AS (
    SELECT file_path, modified_at, octet_length(file_bytes) AS size_bytes,
           string_split(file_path, '/') AS parts, parts[1] AS branch, parts[2] AS folder,
           regexp_extract(parts[3], '^([a-z_]+)_(\d{4}-\d\d-\d\d)(.*)', ['feed', 'day', 'suffix'], 's')
               AS name,
           name['feed'] AS feed, try_cast(name['day'] AS DATE) AS file_date
    FROM export_files
    WHERE len(parts) = 3
)
SELECT file_path, modified_at, size_bytes, branch, feed, file_date, folder = 'weekly' AS is_weekly
FROM paths
WHERE folder = 'weekly' AND name.suffix = '.xlsx' AND dayofweek(file_date) = 0
      AND feed IN ('complete_work_order', 'material_report', 'work_hours')
   OR folder = feed AND day(file_date) = 1
      AND feed IN ('completed_wo_by_route', 'completed_wo_totals_by_primary_employee_by_service',
                   'customer_growth_loss_by_program_category_by_account', 'paid_invoices_by_route')
