-- Latest entry per exact name (ties: larger dataset_id).
SELECT name, dataset_id, description, size_bytes, created_at, uploaded_by FROM dataset_catalog
QUALIFY row_number() OVER (PARTITION BY name ORDER BY created_at DESC, dataset_id DESC) = 1
