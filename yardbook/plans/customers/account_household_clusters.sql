WITH RECURSIVE addresses AS (
    SELECT DISTINCT accountid, lower(trim(piece, ' ')) AS address
    FROM (SELECT accountid, unnest(string_split(emailaddress, ';')) AS piece FROM work_orders)
    WHERE accountid IS NOT NULL AND piece LIKE '%@%'
), personal AS (
    FROM addresses QUALIFY count(*) OVER (PARTITION BY address) <= 20
), links AS (
    SELECT a.accountid AS one, b.accountid AS other FROM personal a JOIN personal b USING (address)
), reach AS (
    SELECT accountid, accountid AS reached FROM work_orders WHERE accountid IS NOT NULL
    UNION
    SELECT accountid, other FROM reach JOIN links ON one = reached
)
SELECT accountid, min(reached) AS household_id, count(*) AS household_size
FROM reach
GROUP BY accountid
