-- Ordering customers, orders and revenue per month and segment, with a total per month.
SELECT period,
       coalesce(label, 'ALL') AS segment,
       grouping(label) = 1 AS is_total,
       count(DISTINCT user_id) AS n_customers,
       count(*) AS n_orders,
       cast(coalesce(sum(amount), 0) AS decimal(28,2)) AS revenue
FROM (
    SELECT DISTINCT order_id, trunc(to_date(ordered_at), 'month') AS period,
                    coalesce(segment, 'UNKNOWN') AS label, user_id, amount
    FROM {orders}
    WHERE ordered_at < cutoff
)
GROUP BY GROUPING SETS ((period, label), (period))
ORDER BY 1, 3, 2
