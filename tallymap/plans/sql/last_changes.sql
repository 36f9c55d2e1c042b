-- Each person's last roster change.
SELECT *
FROM clean_changes
QUALIFY row_number() OVER (PARTITION BY ncid ORDER BY changed_at DESC, change_id DESC) = 1
