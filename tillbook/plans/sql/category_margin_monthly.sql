WITH margins AS (
    SELECT category_name, month, sum(net) AS revenue, sum(net - cost) AS gross_profit,
           round((10000000 * gross_profit)::HUGEINT // nullif((100 * revenue)::HUGEINT, 0) * 0.001, 2)
               AS gross_margin_pct
    FROM $_sold_lines
    WHERE month IS NOT NULL
    GROUP BY category_name, month
)
SELECT this.*, this.gross_margin_pct - previous.gross_margin_pct AS margin_change,
       coalesce(this.gross_margin_pct < 20, false) AS alert
FROM margins this
LEFT JOIN margins previous
    ON previous.category_name IS NOT DISTINCT FROM this.category_name AND previous.month = this.month - INTERVAL 1 MONTH
