"""DuckDB SQL stating what each analysis query returns, used as an independent check.

Each constant is a complete query over the input tables registered as views
under their own names (order_items, products, category_translation, pos_lines,
sku_catalog, basket_text). The SQL is written from the definitions of the results, with
plain self-joins for item sets, so it shares no code path with the Spark
implementation. Queries whose output includes free-form sentences have no SQL.
"""

from __future__ import annotations

from cartlens.functions.text import UNICODE_WHITESPACE
from cartlens.sources.headers import ROLE_ALIASES
from cartlens.params import DEFAULT_PARAMS

_P = DEFAULT_PARAMS

# The white-space characters stripped from keys, as a DuckDB string expression.
_WS = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def _clean(expr: str) -> str:
    stripped = f"trim({expr}, {_WS})"
    return f"(CASE WHEN {stripped} IN ('', 'nan', 'None') THEN NULL ELSE {stripped} END)"


def _num(expr: str) -> str:
    """A plain decimal numeral after stripping, else NULL."""
    s = f"trim({expr}, {_WS})"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def _r(expr: str, places: int) -> str:
    scale = 10**places
    return f"(round_even(({expr}) * {scale}.0, 0) / {scale}.0)"


STAR_LINES = f"""
star_products AS (
    SELECT p.product_id,
           coalesce(t.product_category_name_english, p.product_category_name) AS item_raw
    FROM products p
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
lines AS (
    SELECT * FROM (
        SELECT {_clean('o.order_id')} AS order_id,
               {_clean('sp.item_raw')} AS item_name,
               CAST(CASE WHEN o.price IS NULL OR isnan(o.price) THEN 1.0 ELSE o.price END AS DOUBLE) AS price,
               CAST(1.0 AS DOUBLE) AS quantity,
               CAST(o.order_item_id AS VARCHAR) AS order_item_id
        FROM order_items o
        LEFT JOIN star_products sp ON o.product_id = sp.product_id
    ) WHERE order_id IS NOT NULL AND item_name IS NOT NULL
)"""

CATALOG_LINES = f"""
first_sku AS (
    SELECT row_no, sku, category, pack_size FROM (
        SELECT *, row_number() OVER (PARTITION BY sku ORDER BY row_no) AS rn FROM sku_catalog
    ) WHERE rn = 1
),
lines AS (
    SELECT * FROM (
        SELECT {_clean('p.invoice_no')} AS order_id,
               {_clean('c.category')} AS item_name,
               coalesce({_num('p.unit_price')}, 1.0) AS price,
               coalesce({_num('p.quantity')}, 1.0) AS quantity,
               p.source_file || ':' || CAST(p.line_no AS VARCHAR) AS order_item_id
        FROM pos_lines p
        LEFT JOIN first_sku c ON p.stock_code = c.sku
    ) WHERE order_id IS NOT NULL AND item_name IS NOT NULL
)"""

PRODUCT_LINES = f"""
lines AS (
    SELECT * FROM (
        SELECT {_clean('order_id')} AS order_id,
               {_clean('product_id')} AS item_name,
               CAST(CASE WHEN price IS NULL OR isnan(price) THEN 1.0 ELSE price END AS DOUBLE) AS price,
               CAST(1.0 AS DOUBLE) AS quantity,
               CAST(order_item_id AS VARCHAR) AS order_item_id
        FROM order_items
    ) WHERE order_id IS NOT NULL AND item_name IS NOT NULL
)"""


def _capped_itemsets(min_support: float) -> str:
    """Item sets of up to three items by plain self-joins of the basket pairs."""
    return f"""counted AS (
    SELECT [a.item_name] AS items, count(*) AS freq FROM basket_pairs a GROUP BY a.item_name
    UNION ALL
    SELECT [a.item_name, b.item_name], count(*)
    FROM basket_pairs a JOIN basket_pairs b ON a.order_id = b.order_id AND a.item_name < b.item_name
    GROUP BY a.item_name, b.item_name
    UNION ALL
    SELECT [a.item_name, b.item_name, c.item_name], count(*)
    FROM basket_pairs a
    JOIN basket_pairs b ON a.order_id = b.order_id AND a.item_name < b.item_name
    JOIN basket_pairs c ON a.order_id = c.order_id AND b.item_name < c.item_name
    GROUP BY a.item_name, b.item_name, c.item_name
),
itemsets AS (
    SELECT items, CAST(freq AS BIGINT) AS freq, freq / n AS support FROM counted, nb
    WHERE freq / n >= {min_support}
),
"""


def _uncapped_itemsets(min_support: float) -> str:
    """Item sets of any size: each level extends the last by one larger frequent item (needs WITH RECURSIVE)."""
    return f"""bk AS (SELECT order_id, list_sort(list(item_name)) AS items FROM basket_pairs GROUP BY order_id),
singles AS (
    SELECT item, count(*) AS freq FROM (SELECT unnest(items) AS item FROM bk) GROUP BY item
    HAVING count(*) >= ceil({min_support} * (SELECT n FROM nb))
),
levels(items, freq) AS (
    SELECT [item], freq FROM singles
    UNION ALL
    SELECT cand, f FROM (
        SELECT c.cand, (SELECT count(*) FROM bk WHERE list_has_all(bk.items, c.cand)) AS f
        FROM (SELECT DISTINCT list_append(l.items, s.item) AS cand
              FROM levels l JOIN singles s ON s.item > l.items[-1]) c
    ) WHERE f >= ceil({min_support} * (SELECT n FROM nb))
),
itemsets AS (SELECT items, CAST(freq AS BIGINT) AS freq, freq / n AS support FROM levels, nb),
"""


def _mining(
    min_support: float = _P.min_support,
    min_confidence: float = _P.min_confidence,
    min_lift: float = _P.min_lift,
    percentile: float = _P.low_price_percentile,
    uncapped: bool = False,
) -> str:
    itemset_block = _uncapped_itemsets(min_support) if uncapped else _capped_itemsets(min_support)
    return f""",
pairs AS (SELECT DISTINCT order_id, item_name FROM lines),
basket_pairs AS (
    SELECT * FROM pairs
    WHERE order_id IN (SELECT order_id FROM pairs GROUP BY order_id HAVING count(*) >= 2)
),
nb AS (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) AS n FROM basket_pairs),
{itemset_block}splits AS (
    SELECT items, support, unnest(range(1, (1 << len(items)) - 1)) AS mask
    FROM itemsets WHERE len(items) >= 2
),
sides AS (
    SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
           list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent,
           support
    FROM splits
),
confident_rules AS (
    SELECT s.antecedent, s.consequent, s.support,
           s.support / a.support AS confidence,
           (s.support / a.support) / b.support AS lift
    FROM sides s
    JOIN itemsets a ON a.items = s.antecedent
    JOIN itemsets b ON b.items = s.consequent
    WHERE s.support / a.support >= {min_confidence}
),
kept_rules AS (SELECT * FROM confident_rules WHERE lift >= {min_lift}),
rule_rows AS (
    SELECT array_to_string(antecedent, ', ') AS item_a,
           array_to_string(consequent, ', ') AS item_b,
           {_r('support', 4)} AS support,
           {_r('confidence', 4)} AS confidence,
           {_r('lift', 4)} AS lift,
           len(antecedent) AS n_a, len(consequent) AS n_c, antecedent[1] AS first_a
    FROM kept_rules
),
rule_table AS (
    SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, support DESC, item_a, item_b) AS INTEGER)
               AS position, *
    FROM rule_rows
),
itemset_rows AS (
    SELECT array_to_string(items, ', ') AS itemset_label,
           CAST(len(items) AS INTEGER) AS item_count,
           {_r('support', 4)} AS support
    FROM itemsets
),
itemset_table AS (
    SELECT CAST(row_number() OVER (ORDER BY support DESC, item_count DESC, itemset_label) AS INTEGER) AS position, *
    FROM itemset_rows
),
prices AS (
    SELECT item_name, avg(price) AS average_price, sum(quantity) AS total_units_sold, sum(price) AS total_revenue
    FROM lines GROUP BY item_name
),
cutoff AS (SELECT quantile_cont(average_price, {percentile / 100.0}) AS low_price_cutoff FROM prices),
priced AS (
    SELECT r.item_a, r.item_b, r.support, r.confidence, r.lift, p.average_price, p.total_units_sold
    FROM rule_table r JOIN prices p ON p.item_name = r.first_a
    WHERE r.n_a = 1
),
scored AS (
    SELECT *, CASE WHEN average_price = -1 THEN NULL
                   ELSE {_r('confidence * lift * total_units_sold / (average_price + 1)', 2)} END AS score
    FROM priced, cutoff WHERE average_price <= low_price_cutoff
),
loss_leaders AS (
    SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, lift DESC, confidence DESC, support DESC,
                                            item_a, item_b) AS INTEGER) AS position,
           item_a, item_b, {_r('average_price', 2)} AS average_price, total_units_sold,
           support, confidence, lift, score AS loss_leader_score
    FROM scored
),
pair_rules AS (
    SELECT position, item_a, item_b, support, confidence, lift FROM rule_table WHERE n_a = 1 AND n_c = 1
)"""


STAR = "WITH " + STAR_LINES + _mining()
TILL = "WITH " + CATALOG_LINES + _mining()
PRODUCTS = "WITH " + PRODUCT_LINES + _mining()
STAR_UNCAPPED = "WITH RECURSIVE " + STAR_LINES + _mining(uncapped=True)

RULE_COLS = "position, item_a, item_b, support, confidence, lift"

SAMPLING = f""",
n_rules AS (SELECT count(*) AS n, least(12, greatest(2, count(*))) AS b FROM rule_table),
ranked AS (
    SELECT r.*,
           row_number() OVER (ORDER BY support, position) AS s_rank,
           row_number() OVER (ORDER BY confidence, position) AS c_rank
    FROM rule_table r
),
rule_bins AS (
    SELECT position, item_a, item_b,
           CAST(CASE WHEN n <= 1 THEN 0 ELSE greatest(0, ((s_rank - 1) * b + n - 2) // (n - 1) - 1) END AS INTEGER)
               AS support_bin,
           CAST(CASE WHEN n <= 1 THEN 0 ELSE greatest(0, ((c_rank - 1) * b + n - 2) // (n - 1) - 1) END AS INTEGER)
               AS confidence_bin,
           support, confidence, lift
    FROM ranked, n_rules
),
top_rules_per_bin AS (
    SELECT {RULE_COLS}, support_bin, confidence_bin FROM (
        SELECT *, row_number() OVER (PARTITION BY support_bin, confidence_bin ORDER BY lift DESC, position) AS rn
        FROM rule_bins
    ) WHERE rn <= 2
),
unsampled_rules AS (
    SELECT {RULE_COLS} FROM rule_table r
    WHERE NOT EXISTS (SELECT 1 FROM top_rules_per_bin t WHERE t.item_a = r.item_a AND t.item_b = r.item_b)
)"""

STAR_SAMPLING = STAR + SAMPLING

GRAPH = f""",
ends AS (SELECT item_a AS item FROM pair_rules UNION ALL SELECT item_b FROM pair_rules),
hubs AS (SELECT item FROM ends GROUP BY item ORDER BY count(*) DESC, item LIMIT 10),
hub_rules AS (
    SELECT * FROM pair_rules WHERE item_a IN (SELECT item FROM hubs) AND item_b IN (SELECT item FROM hubs)
),
edges AS (
    SELECT item_a AS src, item_b AS dst FROM pair_rules
    ORDER BY lift DESC, confidence DESC, support DESC, item_a, item_b LIMIT {_P.graph_limit}
)"""

SAMPLE = """,
needed AS (SELECT 260 - (SELECT count(*) FROM top_rules_per_bin) AS needed, (SELECT count(*) FROM unsampled_rules) AS m),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY support, confidence, lift, position) - 1 AS idx FROM unsampled_rules
),
picks AS (
    SELECT DISTINCT least(CAST(floor(i * greatest(CAST(m AS DOUBLE) / needed, 1.0)) AS BIGINT), m - 1) AS idx
    FROM (SELECT unnest(range(0, least(needed, m))) AS i, needed, m FROM needed WHERE needed > 0 AND m > 0)
),
stride_sample AS (
    SELECT position, item_a, item_b, support, confidence, lift FROM numbered WHERE idx IN (SELECT idx FROM picks)
),
union_samples AS (
    SELECT position, item_a, item_b, support, confidence, lift FROM top_rules_per_bin
    UNION
    SELECT * FROM stride_sample
),
representative AS (
    SELECT CAST(position AS INTEGER) AS sample_no, position, item_a, item_b, support, confidence, lift
    FROM rule_table WHERE (SELECT count(*) FROM rule_table) <= 260
    UNION ALL
    SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY support, confidence, lift DESC, position) AS INTEGER) AS sample_no,
               position, item_a, item_b, support, confidence, lift
        FROM union_samples
    ) WHERE sample_no <= 260 AND (SELECT count(*) FROM rule_table) > 260
)"""

STAR_GRAPH = STAR + GRAPH
STAR_SAMPLE = STAR_SAMPLING + SAMPLE


def _select(body: str, query: str) -> str:
    return body + "\n" + query


LOAD_STAR_SQL = _select("WITH " + STAR_LINES, "SELECT * FROM lines")

JOIN_PRODUCTS_SQL = """
SELECT o.order_id, o.order_item_id, o.product_id, o.price, o.ingested_at, p.product_category_name
FROM order_items o LEFT JOIN products p ON o.product_id = p.product_id"""

TRANSLATE_CATEGORIES_SQL = """
SELECT p.product_id, p.product_category_name, t.product_category_name_english AS category_english,
   coalesce(t.product_category_name_english, p.product_category_name) AS item_name
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name"""

ITEM_PRICES_SQL = _select(STAR, "SELECT * FROM prices")

LOW_PRICE_CUTOFF_SQL = _select(STAR, "SELECT * FROM cutoff")

DISTINCT_ORDER_ITEMS_SQL = _select(STAR, "SELECT * FROM pairs")

BASKET_SIZES_SQL = _select(
    "WITH " + STAR_LINES, "SELECT order_id, count(DISTINCT item_name) AS distinct_items FROM lines GROUP BY order_id"
)

MULTI_ITEM_LINES_SQL = _select(STAR, "SELECT * FROM basket_pairs")

BASKETS_SQL = _select(
    STAR, "SELECT order_id, list_sort(list(item_name)) AS items FROM basket_pairs GROUP BY order_id"
)

FREQUENT_ITEMSETS_SQL = _select(STAR, "SELECT * FROM itemsets")

ASSOCIATION_RULES_SQL = _select(STAR, "SELECT * FROM confident_rules")

FILTER_LIFT_SQL = _select(STAR, "SELECT * FROM kept_rules")

SINGLE_ANTECEDENT_RULES_SQL = _select(STAR, "SELECT * FROM kept_rules WHERE len(antecedent) = 1")

ITEMSET_TABLE_SQL = _select(STAR, "SELECT * FROM itemset_table")

RULE_TABLE_SQL = _select(STAR, f"SELECT {RULE_COLS} FROM rule_table")

PAIR_RULES_SQL = _select(STAR, "SELECT * FROM pair_rules")

PRICED_RULES_SQL = _select(STAR, "SELECT * FROM priced")

LOSS_LEADERS_SQL = _select(STAR, "SELECT * FROM loss_leaders")

ANALYZE_STAR_SQL = _select(STAR, "SELECT * FROM loss_leaders")

ITEMSET_SIZES_SQL = _select(
    STAR, "SELECT item_count, count(*) AS itemsets FROM itemset_table GROUP BY item_count"
)

TOP_ITEMSETS_SQL = _select(
    STAR, "SELECT *, item_count = 1 AS is_single FROM itemset_table WHERE position <= 12"
)

RULE_ENDPOINTS_SQL = _select(
    STAR,
    "SELECT item_a, item_b, 'a' AS side, item_a AS item FROM pair_rules "
    "UNION ALL SELECT item_a, item_b, 'b', item_b FROM pair_rules",
)

HUB_ITEMS_SQL = _select(
    STAR,
    """, ends AS (SELECT item_a AS item FROM pair_rules UNION ALL SELECT item_b FROM pair_rules)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, item) AS INTEGER) AS rank, item, count(*) AS occurrences
FROM ends GROUP BY item ORDER BY occurrences DESC, item LIMIT 10""",
)

RULE_GRAPH_EDGES_SQL = _select(
    STAR,
    """SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, support DESC, item_a, item_b) AS INTEGER)
   AS rank, item_a AS src, item_b AS dst, lift, confidence, support
FROM pair_rules ORDER BY rank LIMIT """ + str(_P.graph_limit),
)

METRIC_RANGES_SQL = _select(
    STAR,
    """SELECT scope, metric, min(v) AS min_value, max(v) AS max_value FROM (
SELECT s.scope, m.metric, CASE m.metric WHEN 'support' THEN support WHEN 'confidence' THEN confidence
                                        ELSE lift END AS v
FROM rule_table,
     (VALUES ('first_50', 50), ('first_80', 80)) s(scope, n),
     (VALUES ('support'), ('confidence'), ('lift')) m(metric)
WHERE position <= s.n
) GROUP BY scope, metric""",
)

NORMALIZED_METRICS_SQL = _select(
    STAR,
    """SELECT position, item_a, item_b,
   CASE WHEN max(support) OVER () = min(support) OVER () THEN 0.5
        ELSE (support - min(support) OVER ()) / (max(support) OVER () - min(support) OVER ()) END
       AS support_scaled,
   CASE WHEN max(confidence) OVER () = min(confidence) OVER () THEN 0.5
        ELSE (confidence - min(confidence) OVER ()) / (max(confidence) OVER () - min(confidence) OVER ()) END
       AS confidence_scaled,
   CASE WHEN max(lift) OVER () = min(lift) OVER () THEN 0.5
        ELSE (lift - min(lift) OVER ()) / (max(lift) OVER () - min(lift) OVER ()) END AS lift_scaled
FROM rule_table WHERE position <= 50""",
)

LIFT_WEIGHTED_RULES_SQL = _select(
    STAR,
    f"""SELECT {RULE_COLS}, 48.0 * lift * lift AS weight,
   row_number() OVER (ORDER BY lift DESC, position) <= 7 AS labelled
FROM rule_table WHERE position <= 80""",
)

RULE_BINS_SQL = _select(
    STAR_SAMPLING, "SELECT position, item_a, item_b, support_bin, confidence_bin FROM rule_bins"
)

TOP_RULES_PER_BIN_SQL = _select(STAR_SAMPLING, "SELECT * FROM top_rules_per_bin")

UNSAMPLED_RULES_SQL = _select(STAR_SAMPLING, "SELECT * FROM unsampled_rules")

CLEAN_LINES_SQL = f"""
SELECT * FROM (
SELECT source_file, line_no, {_clean('invoice_no')} AS order_id, {_clean('description')} AS item_name
FROM pos_lines
) WHERE order_id IS NOT NULL AND item_name IS NOT NULL"""

COERCE_MEASURES_SQL = f"""
SELECT source_file, line_no, coalesce({_num('unit_price')}, 1.0) AS price,
   coalesce({_num('quantity')}, 1.0) AS quantity
FROM pos_lines"""

LOAD_LINE_FILES_SQL = f"""
SELECT * FROM (
SELECT {_clean('invoice_no')} AS order_id, {_clean('description')} AS item_name,
       coalesce({_num('unit_price')}, 1.0) AS price, coalesce({_num('quantity')}, 1.0) AS quantity,
       source_file || ':' || CAST(line_no AS VARCHAR) AS order_item_id
FROM pos_lines
) WHERE order_id IS NOT NULL AND item_name IS NOT NULL"""

DEDUPE_CATALOG_SQL = _select("WITH " + CATALOG_LINES, "SELECT * FROM first_sku")

LOAD_WITH_CATALOG_SQL = _select("WITH " + CATALOG_LINES, "SELECT * FROM lines")

ANALYZE_TILL_EXPORTS_SQL = _select(TILL, f"SELECT {RULE_COLS} FROM rule_table")

TILL_LOSS_LEADERS_SQL = _select(TILL, "SELECT * FROM loss_leaders")

PRODUCT_LEVEL_RULES_SQL = _select(PRODUCTS, f"SELECT {RULE_COLS} FROM rule_table")

def _segment_rules(segment_lines: str, segment: str, min_baskets: int = 1) -> str:
    """Per-segment pair rules, given CTEs that end in seg(segment, order_id, item_name)."""
    return f"""
WITH {segment_lines},
bp AS (
    SELECT * FROM seg WHERE ({segment}, order_id) IN (
        SELECT ({segment}, order_id) FROM seg GROUP BY {segment}, order_id HAVING count(*) >= 2)
),
nq AS (
    SELECT {segment}, CAST(count(DISTINCT order_id) AS BIGINT) AS n FROM bp GROUP BY {segment}
    HAVING count(DISTINCT order_id) >= {min_baskets}
),
f1 AS (SELECT {segment}, item_name AS item, count(*) AS freq FROM bp GROUP BY {segment}, item_name),
f2 AS (
    SELECT a.{segment}, a.item_name AS x, b.item_name AS y, count(*) AS freq
    FROM bp a JOIN bp b ON a.{segment} = b.{segment} AND a.order_id = b.order_id AND a.item_name < b.item_name
    GROUP BY a.{segment}, a.item_name, b.item_name
),
fp AS (SELECT f2.*, nq.n FROM f2 JOIN nq USING ({segment}) WHERE f2.freq >= ceil({_P.min_support} * nq.n)),
both_ways AS (
    SELECT {segment}, x AS a, y AS b, freq, n FROM fp UNION ALL SELECT {segment}, y, x, freq, n FROM fp
),
r AS (
    SELECT w.{segment}, w.a AS item_a, w.b AS item_b,
           CAST(w.freq AS DOUBLE) / w.n AS support,
           (CAST(w.freq AS DOUBLE) / w.n) / (CAST(fa.freq AS DOUBLE) / w.n) AS confidence,
           ((CAST(w.freq AS DOUBLE) / w.n) / (CAST(fa.freq AS DOUBLE) / w.n)) / (CAST(fb.freq AS DOUBLE) / w.n) AS lift
    FROM both_ways w
    JOIN f1 fa ON fa.{segment} = w.{segment} AND fa.item = w.a
    JOIN f1 fb ON fb.{segment} = w.{segment} AND fb.item = w.b
),
kept AS (
    SELECT {segment}, item_a, item_b, {_r('support', 4)} AS support, {_r('confidence', 4)} AS confidence,
           {_r('lift', 4)} AS lift
    FROM r WHERE confidence >= {_P.min_confidence} AND lift >= {_P.min_lift}
)
SELECT {segment},
       CAST(row_number() OVER (PARTITION BY {segment} ORDER BY lift DESC, confidence DESC, support DESC, item_a, item_b)
            AS INTEGER) AS position,
       item_a, item_b, support, confidence, lift
FROM kept"""


_LINES_WITH = STAR_LINES.replace(
    "CAST(o.order_item_id AS VARCHAR) AS order_item_id",
    "CAST(o.order_item_id AS VARCHAR) AS order_item_id, o.ingested_at, o.seller_id",
)

PAIR_RULES_BY_QUARTER_SQL = _segment_rules(
    _LINES_WITH
    + """,
order_start AS (SELECT order_id, min(ingested_at) AS first FROM lines GROUP BY order_id),
seg AS (
    SELECT DISTINCT CAST(year(s.first) AS VARCHAR) || '-Q' || CAST(quarter(s.first) AS VARCHAR) AS quarter,
           l.order_id, l.item_name
    FROM lines l JOIN order_start s USING (order_id)
)""",
    "quarter",
)

SELLER_PAIR_RULES_SQL = _segment_rules(
    _LINES_WITH + """,
seg AS (SELECT DISTINCT seller_id, order_id, item_name FROM lines)""",
    "seller_id",
)

TILL_CANCELLATION_PAIRS_SQL = f"""
WITH {CATALOG_LINES},
seg AS (
    SELECT DISTINCT CASE WHEN starts_with(order_id, 'C') THEN 'cancel' ELSE 'sale' END AS kind, order_id, item_name
    FROM lines
),
bp AS (
    SELECT * FROM seg WHERE (kind, order_id) IN (
        SELECT (kind, order_id) FROM seg GROUP BY kind, order_id HAVING count(*) >= 2)
),
nk AS (SELECT kind, count(DISTINCT order_id) AS n FROM bp GROUP BY kind),
f2 AS (
    SELECT a.kind, a.item_name AS item_x, b.item_name AS item_y, count(*) AS freq
    FROM bp a JOIN bp b ON a.kind = b.kind AND a.order_id = b.order_id AND a.item_name < b.item_name
    GROUP BY a.kind, a.item_name, b.item_name
),
shares AS (SELECT f2.*, nk.n, CAST(f2.freq AS DOUBLE) / nk.n AS share FROM f2 JOIN nk USING (kind)),
c AS (
    SELECT * FROM shares WHERE kind = 'cancel' AND freq >= ceil({_P.min_support} * n)
),
s AS (SELECT item_x, item_y, share FROM shares WHERE kind = 'sale'),
j AS (
    SELECT c.item_x, c.item_y, c.freq AS cancel_baskets, c.share AS cancel_support,
           coalesce(s.share, 0.0) AS sale_support
    FROM c LEFT JOIN s USING (item_x, item_y)
)
SELECT item_x, item_y, CAST(cancel_baskets AS BIGINT) AS cancel_baskets,
       {_r('cancel_support', 4)} AS cancel_support, {_r('sale_support', 4)} AS sale_support,
       CASE WHEN sale_support > 0 THEN {_r('cancel_support / sale_support', 4)} END AS ratio
FROM j WHERE cancel_support > sale_support"""

HUB_RULES_SQL = _select(STAR_GRAPH, "SELECT * FROM hub_rules")

LIFT_MATRIX_SQL = _select(
    STAR_GRAPH,
    """SELECT r.item_a, c.item_b, coalesce(max(h.lift), 0.0) AS lift
FROM (SELECT DISTINCT item_a FROM hub_rules) r
CROSS JOIN (SELECT DISTINCT item_b FROM hub_rules) c
LEFT JOIN hub_rules h ON h.item_a = r.item_a AND h.item_b = c.item_b
GROUP BY r.item_a, c.item_b""",
)

ITEM_DEGREES_SQL = _select(
    STAR_GRAPH,
    """SELECT item, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree,
       CAST(sum(i) + sum(o) AS BIGINT) AS degree, sum(o) > 0 AS is_source
FROM (SELECT src AS item, 0 AS i, 1 AS o FROM edges UNION ALL SELECT dst, 1, 0 FROM edges)
GROUP BY item""",
)

STRIDE_SAMPLE_SQL = _select(STAR_SAMPLE, "SELECT * FROM stride_sample")

UNION_SAMPLES_SQL = _select(STAR_SAMPLE, "SELECT * FROM union_samples")

REPRESENTATIVE_RULES_SQL = _select(STAR_SAMPLE, "SELECT * FROM representative")

HIGHLIGHTED_RULES_SQL = _select(
    STAR_SAMPLE,
    """SELECT sample_no, item_a, item_b,
       count(*) OVER () <= 35
       OR row_number() OVER (ORDER BY 2.0 * lift + confidence + support DESC, sample_no) <= 24 AS highlighted
FROM representative""",
)

METRIC_CORRELATION_SQL = _select(
    STAR_SAMPLE,
    """SELECT count(*) AS rules,
       CASE WHEN count(*) >= 2 AND stddev_samp(support) > 0 AND stddev_samp(confidence) > 0
            THEN covar_samp(support, confidence) / (stddev_samp(support) * stddev_samp(confidence)) END
           AS pearson_r
FROM representative""",
)

STREAM_PAIR_COUNTS_SQL = _select(
    STAR,
    """SELECT a.item_name AS item_x, b.item_name AS item_y, count(*) AS baskets
FROM basket_pairs a JOIN basket_pairs b ON a.order_id = b.order_id AND a.item_name < b.item_name
GROUP BY a.item_name, b.item_name""",
)

BASKET_RECOMMENDATIONS_SQL = _select(
    STAR,
    """, bk AS (SELECT order_id, list(item_name) AS items FROM basket_pairs GROUP BY order_id),
applied AS (
    SELECT b.order_id, b.items, r.consequent, r.confidence
    FROM bk b JOIN kept_rules r ON list_has_all(b.items, r.antecedent)
)
SELECT order_id, item, max(confidence) AS confidence, count(*) AS rules
FROM (SELECT order_id, items, confidence, unnest(consequent) AS item FROM applied)
WHERE NOT list_contains(items, item)
GROUP BY order_id, item""",
)

VALIDATE_STAR_LINES_SQL = f"""
WITH usable AS (
    SELECT p.product_id,
           bool_or({_clean('coalesce(t.product_category_name_english, p.product_category_name)')} IS NOT NULL)
               AS has_item
    FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
    GROUP BY p.product_id
),
labelled AS (
    SELECT CASE WHEN {_clean('o.order_id')} IS NULL THEN 'blank_order_id'
                WHEN o.product_id IS NULL THEN 'null_product_id'
                WHEN u.has_item IS NULL THEN 'unknown_product'
                WHEN NOT u.has_item THEN 'no_category'
                ELSE 'clean' END AS reason
    FROM order_items o LEFT JOIN usable u ON o.product_id = u.product_id
),
reasons AS (
    SELECT * FROM (VALUES ('blank_order_id'), ('null_product_id'), ('unknown_product'), ('no_category'),
                          ('clean'), ('price_defaulted'), ('repeated_row')) r(reason)
),
counts AS (
    SELECT reason, count(*) AS n FROM labelled GROUP BY reason
    UNION ALL
    SELECT 'price_defaulted', count(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM order_items
    UNION ALL
    SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) FROM order_items
)
SELECT r.reason, CAST(coalesce(c.n, 0) AS BIGINT) AS rows FROM reasons r LEFT JOIN counts c USING (reason)"""

EXPORT_RESULTS_JSON_SQL = _select(
    STAR,
    """SELECT 'summary' AS dataset, CAST(1 AS BIGINT) AS records
UNION ALL SELECT 'rules', count(*) FROM rule_table
UNION ALL SELECT 'loss_leaders', count(*) FROM loss_leaders
UNION ALL SELECT 'itemsets', count(*) FROM itemset_table
UNION ALL SELECT 'recommendations',
    least(5, (SELECT count(*) FROM pair_rules))
    + least(3, (SELECT count(*) FROM loss_leaders WHERE loss_leader_score IS NOT NULL))
    + least(3, (SELECT count(*) FROM pair_rules WHERE confidence >= 0.3))
    + least(3, (SELECT count(*) FROM itemset_table WHERE item_count = 1))
    + least(2, (SELECT count(*) FROM itemset_table WHERE item_count >= 3))""",
)

BASKET_TEXT_LINES = f"""
text_files AS (
    SELECT source_file, bool_and(TRY(decode(raw)) IS NOT NULL) AS utf8 FROM basket_text GROUP BY source_file
),
decoded AS (
    SELECT b.source_file, b.line_no,
           CASE WHEN f.utf8 THEN 'UTF-8' ELSE 'ISO-8859-1' END AS encoding,
           CASE WHEN f.utf8 THEN decode(b.raw)
                ELSE array_to_string(list_transform(range(0, octet_length(b.raw)),
                     lambda i: chr(CAST(('0x' || substr(hex(b.raw), 2 * i + 1, 2)) AS INTEGER))), '') END AS text
    FROM basket_text b JOIN text_files f USING (source_file)
),
pieces AS (
    SELECT source_file, line_no, trim(piece, {_WS}) AS item
    FROM (SELECT source_file, line_no, unnest(string_split(trim(text, {_WS}), ',')) AS piece FROM decoded)
),
basket_lines AS (
    SELECT source_file || ':transaction_' || CAST(line_no AS VARCHAR) AS order_id, item AS item_name,
           CAST(1.0 AS DOUBLE) AS price, CAST(1.0 AS DOUBLE) AS quantity,
           source_file || ':' || CAST(line_no AS VARCHAR) || ':' || item AS order_item_id
    FROM pieces WHERE item <> ''
)"""

DECODE_TEXT_FILES_SQL = "WITH " + BASKET_TEXT_LINES + "\nSELECT * FROM decoded"

LOAD_BASKET_LINES_SQL = "WITH " + BASKET_TEXT_LINES + "\nSELECT * FROM basket_lines"

ANALYZE_BASKET_TEXT_SQL = (
    "WITH " + BASKET_TEXT_LINES + ",\nlines AS (SELECT * FROM basket_lines)" + _mining() + "\nSELECT * FROM itemset_table"
)

UNION_SOURCES_SQL = (
    "WITH "
    + STAR_LINES
    + ","
    + BASKET_TEXT_LINES
    + f"""
SELECT 'star' AS layout, * FROM lines
UNION ALL SELECT 'line_files', * FROM ({LOAD_LINE_FILES_SQL})
UNION ALL SELECT 'basket_text', * FROM basket_lines"""
)

BASKET_SIZE_PROFILE_SQL = f"""
WITH sources AS ({UNION_SOURCES_SQL}),
sizes AS (
    SELECT layout, CAST(count(DISTINCT item_name) AS BIGINT) AS distinct_items FROM sources GROUP BY layout, order_id
),
counted AS (SELECT layout, distinct_items, CAST(count(*) AS BIGINT) AS orders FROM sizes GROUP BY layout, distinct_items)
SELECT layout, distinct_items, orders,
       {_r('CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY layout)', 4)} AS share
FROM counted"""

UPSERT_ORDER_ITEMS_SQL = f"""
WITH stripped AS (
    SELECT trim(order_id, {_WS}) AS order_id, order_item_id, product_id, seller_id, price, freight_value,
           shipping_limit_date, ingested_at
    FROM order_items WHERE trim(order_id, {_WS}) <> ''
)
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, shipping_limit_date, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY ingested_at DESC, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, price DESC NULLS LAST,
                 freight_value DESC NULLS LAST, shipping_limit_date DESC NULLS LAST) AS rn
    FROM stripped
) WHERE rn = 1"""

FREQUENT_ITEMSETS_UNCAPPED_SQL = _select(STAR_UNCAPPED, "SELECT * FROM itemsets")

DESKTOP_RULE_EXPORT_SQL = _select(STAR_UNCAPPED, f"SELECT {RULE_COLS} FROM rule_table")

DESKTOP_LOSS_LEADER_EXPORT_SQL = _select(STAR_UNCAPPED, "SELECT * FROM loss_leaders")

_ALIAS_ROWS = ", ".join(
    f"('{role}', '{alias}', {rank})" for role, aliases in ROLE_ALIASES.items() for rank, alias in enumerate(aliases)
)
_HEADER_TABLES = ("order_items", "products", "category_translation", "pos_lines", "sku_catalog", "basket_text")

RESOLVE_HEADERS_SQL = f"""
WITH aliases(role, alias, rank) AS (VALUES {_ALIAS_ROWS}),
cols AS (
    SELECT table_name, column_name, ordinal_position,
           replace(lower(trim(column_name)), '-', '_') AS norm
    FROM information_schema.columns
    WHERE table_name IN ({", ".join(f"'{t}'" for t in _HEADER_TABLES)})
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY table_name, norm ORDER BY ordinal_position DESC) AS rn FROM cols
    ) WHERE rn = 1
),
matched AS (
    SELECT l.table_name, a.role, l.column_name, a.rank FROM latest l JOIN aliases a ON a.alias = l.norm
),
best AS (
    SELECT table_name, role, arg_min(column_name, rank) AS column_name FROM matched GROUP BY table_name, role
),
grid AS (
    SELECT t.table_name, r.role
    FROM (SELECT DISTINCT table_name FROM cols) t CROSS JOIN (SELECT DISTINCT role FROM aliases) r
)
SELECT g.table_name, g.role, b.column_name AS "column"
FROM grid g LEFT JOIN best b USING (table_name, role)"""

SQL_BY_QUERY: dict[str, str] = {
    "load_star": LOAD_STAR_SQL,
    "join_products": JOIN_PRODUCTS_SQL,
    "translate_categories": TRANSLATE_CATEGORIES_SQL,
    "item_prices": ITEM_PRICES_SQL,
    "low_price_cutoff": LOW_PRICE_CUTOFF_SQL,
    "distinct_order_items": DISTINCT_ORDER_ITEMS_SQL,
    "basket_sizes": BASKET_SIZES_SQL,
    "multi_item_lines": MULTI_ITEM_LINES_SQL,
    "baskets": BASKETS_SQL,
    "frequent_itemsets": FREQUENT_ITEMSETS_SQL,
    "association_rules": ASSOCIATION_RULES_SQL,
    "filter_lift": FILTER_LIFT_SQL,
    "single_antecedent_rules": SINGLE_ANTECEDENT_RULES_SQL,
    "itemset_table": ITEMSET_TABLE_SQL,
    "rule_table": RULE_TABLE_SQL,
    "pair_rules": PAIR_RULES_SQL,
    "priced_rules": PRICED_RULES_SQL,
    "loss_leaders": LOSS_LEADERS_SQL,
    "analyze_star": ANALYZE_STAR_SQL,
    "itemset_sizes": ITEMSET_SIZES_SQL,
    "top_itemsets": TOP_ITEMSETS_SQL,
    "rule_endpoints": RULE_ENDPOINTS_SQL,
    "hub_items": HUB_ITEMS_SQL,
    "rule_graph_edges": RULE_GRAPH_EDGES_SQL,
    "metric_ranges": METRIC_RANGES_SQL,
    "normalized_metrics": NORMALIZED_METRICS_SQL,
    "lift_weighted_rules": LIFT_WEIGHTED_RULES_SQL,
    "rule_bins": RULE_BINS_SQL,
    "top_rules_per_bin": TOP_RULES_PER_BIN_SQL,
    "unsampled_rules": UNSAMPLED_RULES_SQL,
    "clean_lines": CLEAN_LINES_SQL,
    "coerce_measures": COERCE_MEASURES_SQL,
    "load_line_files": LOAD_LINE_FILES_SQL,
    "dedupe_catalog": DEDUPE_CATALOG_SQL,
    "load_with_catalog": LOAD_WITH_CATALOG_SQL,
    "analyze_till_exports": ANALYZE_TILL_EXPORTS_SQL,
    "till_loss_leaders": TILL_LOSS_LEADERS_SQL,
    "product_level_rules": PRODUCT_LEVEL_RULES_SQL,
    "pair_rules_by_quarter": PAIR_RULES_BY_QUARTER_SQL,
    "seller_pair_rules": SELLER_PAIR_RULES_SQL,
    "till_cancellation_pairs": TILL_CANCELLATION_PAIRS_SQL,
    "hub_rules": HUB_RULES_SQL,
    "lift_matrix": LIFT_MATRIX_SQL,
    "item_degrees": ITEM_DEGREES_SQL,
    "stride_sample": STRIDE_SAMPLE_SQL,
    "union_samples": UNION_SAMPLES_SQL,
    "representative_rules": REPRESENTATIVE_RULES_SQL,
    "highlighted_rules": HIGHLIGHTED_RULES_SQL,
    "metric_correlation": METRIC_CORRELATION_SQL,
    "stream_pair_counts": STREAM_PAIR_COUNTS_SQL,
    "basket_recommendations": BASKET_RECOMMENDATIONS_SQL,
    "validate_star_lines": VALIDATE_STAR_LINES_SQL,
    # With every table present a folder loads as the star layout, whether as
    # tables or written out as CSV files; the streamed rule table ends equal to
    # the batch one.
    "load_folder": LOAD_STAR_SQL,
    "load_csv_folder": LOAD_STAR_SQL,
    "incremental_star_refresh": RULE_TABLE_SQL,
    "export_results_json": EXPORT_RESULTS_JSON_SQL,
    "decode_text_files": DECODE_TEXT_FILES_SQL,
    "load_basket_lines": LOAD_BASKET_LINES_SQL,
    "analyze_basket_text": ANALYZE_BASKET_TEXT_SQL,
    "union_sources": UNION_SOURCES_SQL,
    "basket_size_profile": BASKET_SIZE_PROFILE_SQL,
    "upsert_order_items": UPSERT_ORDER_ITEMS_SQL,
    "frequent_itemsets_uncapped": FREQUENT_ITEMSETS_UNCAPPED_SQL,
    "desktop_rule_export": DESKTOP_RULE_EXPORT_SQL,
    "desktop_loss_leader_export": DESKTOP_LOSS_LEADER_EXPORT_SQL,
    "resolve_headers": RESOLVE_HEADERS_SQL,
}
