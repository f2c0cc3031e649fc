-- uses: technician_roster, payroll_paid_hours
WITH RECURSIVE members AS (
    SELECT 'emp:' || employeenumber AS member, last_name, first_name
    FROM technician_roster WHERE employeenumber IS NOT NULL
    UNION
    SELECT 'pay:' || emp_code, last_name, first_name FROM payroll_paid_hours WHERE emp_code <> '0'
), links AS (
    SELECT a.member AS one, b.member AS other
    FROM members a JOIN members b USING (last_name, first_name)
    WHERE last_name <> '' AND first_name <> ''
), reach AS (
    SELECT member, member AS reached FROM members
    UNION
    SELECT member, other FROM reach JOIN links ON one = reached
)
SELECT *, count(*) FILTER (member LIKE 'emp:%') OVER (PARTITION BY cluster_id) AS employee_numbers,
       count(*) FILTER (member LIKE 'pay:%') OVER (PARTITION BY cluster_id) AS pay_codes
FROM (SELECT member, min(reached) AS cluster_id FROM reach GROUP BY member)
