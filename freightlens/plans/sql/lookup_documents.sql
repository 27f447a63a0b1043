SELECT d.id, d.shipment_id, d.name, d.file_content, d.document_type, d.created_at FROM shipment_documents d
WHERE d.shipment_id IN (SELECT target_id FROM change_requests WHERE entity = 'shipment'
  AND action IN ('attach_documents', 'attach_pod') AND target_id IS NOT NULL)
