SELECT i.id, i.shipment_id, i.description, i.quantity, i.weight, i.value FROM shipment_items i
WHERE i.shipment_id IN (SELECT target_id FROM change_requests WHERE entity = 'shipment' AND target_id IS NOT NULL)
