-- The ground services scheduled to arrive in March 2024.
SELECT * FROM turn_activity WHERE sta >= TIMESTAMP '2024-03-01' AND sta < TIMESTAMP '2024-04-01'
