SELECT '星河彼岸' AS film_name, '星河彼岸预售2025-06-14.xlsx' AS file_name, '星河彼岸预售2025-06-14' AS subject,
  coalesce(array_to_string(list_sort(list(mail_addr)), ','), '') AS recipients, count(*) AS recipient_count
FROM recipients WHERE active
