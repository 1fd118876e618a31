-- CSV catalog entries (case-sensitive suffix and prefix tests) whose name contains 'ore', newest first, at most 50.
SELECT dataset_id, name, description, size_bytes, created_at, uploaded_by FROM dataset_catalog
WHERE suffix(name, '.csv') AND NOT starts_with(name, 'tmp_') AND contains(lower(name), 'ore')
ORDER BY created_at DESC, dataset_id DESC LIMIT 50
