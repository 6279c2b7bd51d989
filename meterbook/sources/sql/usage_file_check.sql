SELECT upload_id, file_path, invoice_month, service, status, missing_columns FROM $checked_uploads
