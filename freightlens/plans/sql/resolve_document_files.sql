SELECT d.id, d.shipment_id, d.file_content, f.path IS NOT NULL AS file_exists, f.length AS size, f.modified_at
FROM shipment_documents d LEFT JOIN stored_files f ON f.path = d.file_content
