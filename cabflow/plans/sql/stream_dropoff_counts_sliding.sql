-- The stream drops no ride, so it ends with the counts over the whole table.
SELECT * FROM {dropoff_counts_sliding}
