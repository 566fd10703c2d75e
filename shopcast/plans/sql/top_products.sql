, frag AS (
  SELECT shop_id, unnest(string_split(item_name, ',')) AS fragment,
    CASE WHEN regexp_full_match(quantity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
          AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE)) THEN trunc(TRY_CAST(trim(quantity) AS DOUBLE))::BIGINT END AS qty
  FROM raw),
units AS (SELECT shop_id, fragment, sum(qty)::BIGINT AS units FROM frag WHERE qty IS NOT NULL GROUP BY ALL)
SELECT shop_id, rank, fragment, units FROM (
  SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY units DESC, fragment ASC)::INTEGER AS rank FROM units)
WHERE rank <= 20
