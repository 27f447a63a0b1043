WITH s AS (SELECT * FROM shipments s WHERE s.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND s.created_at <= TIMESTAMP '2024-12-31 00:00:00' AND (contains(translate(lower(s.customer), 'áéíóúüñ', 'aeiouun'), 'cordillera') OR contains(translate(lower(s.destination_address), 'áéíóúüñ', 'aeiouun'), 'cordillera') OR contains(translate(lower(s.ref_code), 'áéíóúüñ', 'aeiouun'), 'cordillera'))),
it AS (SELECT shipment_id, list(struct_pack(id := id, description := description, quantity := quantity, weight := weight, value := value) ORDER BY id) AS items
  FROM shipment_items WHERE shipment_id IN (SELECT id FROM s) GROUP BY shipment_id),
dc AS (SELECT shipment_id, list(struct_pack(id := id, name := name, file_content := file_content, document_type := document_type, created_at := created_at) ORDER BY id) AS documents
  FROM shipment_documents WHERE shipment_id IN (SELECT id FROM s) GROUP BY shipment_id)
SELECT s.id, s.ref_code, s.customer, s.subclient, s.subclient_id, s.client_id, s.origin_address, s.origin_lat, s.origin_lng, s.destination_address, s.destination_lat, s.destination_lng, s.status, s.shipping_cost, s.driver_id, s.lift_gate, s.appointment, s.pallet_jack, s.comments, s.created_at, s.updated_at, u.firstname AS driver_firstname, u.lastname AS driver_lastname,
  coalesce(it.items, []) AS items, coalesce(dc.documents, []) AS documents
FROM s LEFT JOIN app_users u ON u.id = s.driver_id LEFT JOIN it ON it.shipment_id = s.id LEFT JOIN dc ON dc.shipment_id = s.id
ORDER BY s.created_at DESC, s.id DESC
