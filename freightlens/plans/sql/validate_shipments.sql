SELECT id, 'ref_code' AS field, 'required' AS rule FROM shipments WHERE ref_code IS NULL
UNION ALL SELECT id, 'ref_code', 'min' FROM shipments WHERE ref_code IS NOT NULL AND (strlen(ref_code) < 3)
UNION ALL SELECT id, 'ref_code', 'max' FROM shipments WHERE ref_code IS NOT NULL AND (strlen(ref_code) > 20)
UNION ALL SELECT id, 'customer' AS field, 'required' AS rule FROM shipments WHERE customer IS NULL
UNION ALL SELECT id, 'customer', 'min' FROM shipments WHERE customer IS NOT NULL AND (strlen(customer) < 3)
UNION ALL SELECT id, 'customer', 'max' FROM shipments WHERE customer IS NOT NULL AND (strlen(customer) > 100)
UNION ALL SELECT id, 'origin_address' AS field, 'required' AS rule FROM shipments WHERE origin_address IS NULL
UNION ALL SELECT id, 'origin_address', 'min' FROM shipments WHERE origin_address IS NOT NULL AND (strlen(origin_address) < 5)
UNION ALL SELECT id, 'destination_address' AS field, 'required' AS rule FROM shipments WHERE destination_address IS NULL
UNION ALL SELECT id, 'destination_address', 'min' FROM shipments WHERE destination_address IS NOT NULL AND (strlen(destination_address) < 5)
UNION ALL SELECT id, 'shipping_cost' AS field, 'required' AS rule FROM shipments WHERE shipping_cost IS NULL
UNION ALL SELECT id, 'shipping_cost', 'min' FROM shipments WHERE shipping_cost IS NOT NULL AND (shipping_cost < 0)
UNION ALL SELECT id, 'driver_id' AS field, 'required' AS rule FROM shipments WHERE driver_id IS NULL
UNION ALL SELECT id, 'driver_id', 'min' FROM shipments WHERE driver_id IS NOT NULL AND (driver_id < 1)
UNION ALL SELECT id, 'driver_id', 'exists' FROM shipments WHERE driver_id IS NOT NULL AND (driver_id >= 1 AND driver_id NOT IN (SELECT id FROM app_users))
UNION ALL SELECT id, 'lift_gate', 'allowed' FROM shipments WHERE lift_gate IS NOT NULL AND (lift_gate NOT IN ('YES', 'NO'))
UNION ALL SELECT id, 'appointment', 'allowed' FROM shipments WHERE appointment IS NOT NULL AND (appointment NOT IN ('YES', 'NO'))
UNION ALL SELECT id, 'pallet_jack', 'allowed' FROM shipments WHERE pallet_jack IS NOT NULL AND (pallet_jack NOT IN ('YES', 'NO'))
UNION ALL SELECT id, 'status', 'allowed' FROM shipments WHERE status IS NOT NULL AND (status NOT IN ('pendiente', 'en_transito', 'entregado', 'cancelado'))
