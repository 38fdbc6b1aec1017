WITH held AS (
    SELECT product, count(*) AS baskets FROM basket_items GROUP BY 1
),
shared AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets
    FROM basket_items a
    JOIN basket_items b ON a.basket = b.basket AND a.product < b.product
    GROUP BY 1, 2
    HAVING count(*) >= 5
)
SELECT
    s.*,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    s.baskets / a.baskets AS confidence_a_to_b,
    s.baskets / b.baskets AS confidence_b_to_a,
    s.baskets * (SELECT count(DISTINCT basket) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM shared s
JOIN held a ON a.product = s.product_a
JOIN held b ON b.product = s.product_b
