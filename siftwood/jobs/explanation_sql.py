"""DuckDB reference query for the feature importance job."""

FEATURE_IMPORTANCE = """
WITH nodes AS (
    SELECT *, list_sum(class_counts) AS weight,
           weight - list_sum([count * count FOR count IN class_counts]) / weight AS impurity
    FROM forest_nodes
), credits AS (
    SELECT n.model_id, n.tree_no, n.feature_no, n.impurity - l.impurity - r.impurity AS credit,
           sum(credit) OVER (PARTITION BY n.model_id, n.tree_no) AS tree_credit
    FROM nodes n
    JOIN nodes l ON (l.model_id, l.tree_no, l.node_no) = (n.model_id, n.tree_no, n.left_no)
    JOIN nodes r ON (r.model_id, r.tree_no, r.node_no) = (n.model_id, n.tree_no, n.right_no)
    QUALIFY tree_credit > 1e-12
), importances AS (
    SELECT model_id, feature_no, sum(credit / tree_credit / n_trees) AS share
    FROM credits JOIN (SELECT model_id, count(DISTINCT tree_no) AS n_trees FROM credits GROUP BY 1) USING (model_id)
    GROUP BY ALL
)
SELECT model_id, (row_number() OVER (PARTITION BY model_id ORDER BY coalesce(share, 0) DESC, feature_no))::INT AS rank,
       if(kind = 'indicator', source_column || '_' || category, source_column) AS feature,
       coalesce(share, 0) AS importance
FROM model_features LEFT JOIN importances USING (model_id, feature_no) QUALIFY rank <= 20
"""
