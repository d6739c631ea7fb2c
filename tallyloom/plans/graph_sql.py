"""DuckDB reference queries for the graph jobs, run on input table views."""

FIELD_PATTERN = r"[^ \t\n\x0B\f\r]+"

_SOURCES = "('0', '24', '135', '2054', '1029')"

CRAWL_CTE = f"""
    crawl AS (
        SELECT src, dst, min(seen_at) AS first_seen, max(seen_at) AS last_seen FROM peer_edges
        WHERE regexp_full_match(src, '{FIELD_PATTERN}') AND regexp_full_match(dst, '{FIELD_PATTERN}')
        GROUP BY src, dst)
"""

_GRAPH_CTE = f"""
    heads AS (
        SELECT ids[1] AS src, ids[2:] AS targets
        FROM (SELECT regexp_extract_all(line, '{FIELD_PATTERN}') AS ids FROM peer_adjacency)
        WHERE len(ids) > 0),
    edges AS MATERIALIZED (SELECT src, unnest(targets) AS dst FROM heads),
    nodes AS MATERIALIZED (SELECT src AS node_id FROM heads UNION SELECT dst FROM edges)
"""


def _uniform_restart_sql(nodes_table: str = "nodes") -> str:
    return f"SELECT '' AS set_name, node_id, 1 / count(*) OVER () AS restart FROM {nodes_table}"


def _iteration_ctes(
    prefix: str, restart_sql: str, edges_table: str = "edges", keeping: str = ""
) -> str:
    """Build the PageRank iteration CTEs ``<prefix>0`` to ``<prefix>10``.

    A node is dangling if it is not a ``src`` in the ``keeping`` table (``edges_table`` by default).
    """
    initial_ctes = f"""
        {prefix}_links AS MATERIALIZED (
            SELECT src, dst, count(*) OVER (PARTITION BY src) AS degree FROM {edges_table}),
        {prefix}0 AS MATERIALIZED (
            SELECT *, node_id NOT IN (SELECT src FROM {keeping or edges_table}) AS dangling,
                   restart::DOUBLE AS score
            FROM ({restart_sql}))
    """
    step_ctes = (f"""
        {prefix}{step + 1} AS MATERIALIZED (
            SELECT set_name, node_id, restart, dangling, r.score AS earlier,
                   sum(if(dangling, r.score, 0)) OVER (PARTITION BY set_name) AS mass,
                   0.85 * coalesce(inflow, 0) + (0.15 + 0.85 * mass) * restart AS score
            FROM (SELECT set_name, node_id, restart, dangling, score FROM {prefix}{step}) r
            LEFT JOIN (
                SELECT set_name, dst AS node_id, sum(score / degree) AS inflow
                FROM {prefix}{step} JOIN {prefix}_links ON node_id = src GROUP BY set_name, dst
            ) USING (set_name, node_id))
        """ for step in range(10))
    return ",".join([initial_ctes, *step_ctes])


DEGREES_SQL = f"""
    WITH {_GRAPH_CTE}
    SELECT node_id, (SELECT count(*) FROM edges WHERE src = node_id) AS out_degree,
           (SELECT count(*) FROM edges WHERE dst = node_id) AS in_degree,
           node_id IN (SELECT src FROM heads) AS listed,
           node_id NOT IN (SELECT src FROM edges) AS dead_end
    FROM nodes
"""

ADJACENCY_LINES_SQL = f"""
    WITH {CRAWL_CTE}
    SELECT node_id, count(dst) AS out_degree,
           concat_ws(' ', node_id, string_agg(dst, ' ' ORDER BY dst)) AS line
    FROM (SELECT src AS node_id FROM crawl UNION SELECT dst FROM crawl)
    LEFT JOIN crawl ON src = node_id
    GROUP BY node_id
"""

MERGED_LINKS_SQL = f"""
    WITH {_GRAPH_CTE}, {CRAWL_CTE}
    SELECT src, dst, if(count(*) = 2, 'confirmed', max(status)) AS status,
           min(first_seen) AS first_seen, max(last_seen) AS last_seen
    FROM (SELECT *, 'new' AS status FROM crawl UNION SELECT src, dst, NULL, NULL, 'old' FROM edges)
    GROUP BY src, dst
"""

TOP_PAGERANK_SQL = f"""
    WITH {_GRAPH_CTE}, {_iteration_ctes("ranks", _uniform_restart_sql(), keeping="heads")}
    SELECT node_id, score AS pagerank_score FROM ranks10
    ORDER BY round(score, 10) DESC, node_id LIMIT 20
"""

_PERSONALIZED_RESTART_SQL = f"""
    SELECT '' AS set_name, node_id, if(node_id IN {_SOURCES}, 1 / 5, 0) AS restart FROM nodes
"""

TOP_PERSONALIZED_SQL = f"""
    WITH {_GRAPH_CTE}, {_iteration_ctes("ranks", _PERSONALIZED_RESTART_SQL, keeping="heads")}
    SELECT node_id, score AS ppr_score FROM ranks10 ORDER BY round(score, 10) DESC, node_id LIMIT 20
"""

FULL_PAGERANK_SQL = f"""
    WITH {_GRAPH_CTE}, {_iteration_ctes("ranks", _uniform_restart_sql())}
    SELECT node_id, score AS pagerank_score FROM ranks10
"""

_TRACE_STEPS_SQL = " UNION ALL ".join(
    f"SELECT '{strategy}' AS rule, {step} AS iteration, * FROM {strategy}_{step}"
    for strategy in ("all", "unlisted")
    for step in range(1, 11)
)

MASS_TRACE_SQL = f"""
    WITH {_GRAPH_CTE}, {_iteration_ctes("all_", _uniform_restart_sql())},
    {_iteration_ctes("unlisted_", _uniform_restart_sql(), keeping="heads")}
    SELECT rule AS dangling, iteration, max(mass) AS dangling_mass, sum(score) AS total_mass,
           sum(abs(score - earlier)) AS l1_change
    FROM ({_TRACE_STEPS_SQL}) GROUP BY rule, iteration
"""

RANK_SHIFT_SQL = f"""
    WITH {_GRAPH_CTE}, {CRAWL_CTE},
    old_edges AS (SELECT DISTINCT src, dst FROM edges),
    new_edges AS (SELECT src, dst FROM edges UNION SELECT src, dst FROM crawl),
    new_nodes AS (FROM nodes UNION SELECT unnest([src, dst]) FROM crawl),
    {_iteration_ctes("before", _uniform_restart_sql(), "old_edges")},
    {_iteration_ctes("after", _uniform_restart_sql("new_nodes"), "new_edges")}
    SELECT node_id, before10.score AS old_score, after10.score AS new_score
    FROM after10 LEFT JOIN before10 USING (node_id)
"""

_SOURCE_SET_RESTARTS_SQL = """
    SELECT set_name, node_id, if(list_contains(members, node_id), 1 / len(members), 0) AS restart
    FROM (SELECT set_name, list(DISTINCT node_id) AS members,
                 unnest((SELECT list(node_id) FROM nodes)) AS node
          FROM rank_sources JOIN nodes USING (node_id) GROUP BY set_name
    ) AS sets(set_name, members, node_id)
"""

TOP_PER_SOURCE_SET_SQL = f"""
    WITH {_GRAPH_CTE}, {_iteration_ctes("ranks", _SOURCE_SET_RESTARTS_SQL)}
    SELECT set_name,
           (row_number() OVER (PARTITION BY set_name
                               ORDER BY round(score, 10) DESC, node_id))::INT AS rank,
           node_id, score AS ppr_score
    FROM ranks10 WHERE score > 0 QUALIFY rank <= 20
"""
