-- Each reversal with the charges of the 24 hours before it that it cancels.
SELECT reversal.record_id AS reversal_id,
       charge.record_id AS charge_id,
       -reversal.total_amount AS refunded_amount,
       (epoch_us(reversal.received_at) - epoch_us(charge.received_at)) // 1000000 AS delay_sec
FROM rides reversal
LEFT JOIN rides charge
       ON charge.vendor_id = reversal.vendor_id
      AND charge.tpep_pickup_datetime = reversal.tpep_pickup_datetime
      AND charge.tpep_dropoff_datetime = reversal.tpep_dropoff_datetime
      AND charge.pu_location_id = reversal.pu_location_id
      AND charge.do_location_id = reversal.do_location_id
      AND charge.total_amount = -reversal.total_amount
      AND reversal.received_at BETWEEN charge.received_at AND charge.received_at + INTERVAL 24 HOURS
WHERE reversal.total_amount < 0
