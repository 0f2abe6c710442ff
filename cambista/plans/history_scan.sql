-- The landed history, unchanged.
SELECT * FROM snapshot_history
