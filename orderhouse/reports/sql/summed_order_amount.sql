CAST(sum(CAST(quantity AS BIGINT) * unit_price) AS BIGINT) AS total_amount
