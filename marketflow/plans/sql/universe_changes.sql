WITH pg AS (
  SELECT page_id, fetched_at, regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table\s*>', 1) AS tbl
  FROM universe_pages WHERE regexp_matches(html, '(?i)<table[\s>]')
), rows_ AS (
  SELECT page_id, fetched_at, unnest(pieces) AS row_html, generate_subscripts(pieces, 1) AS row_no
  FROM (SELECT *, string_split_regex(tbl, '(?i)<tr\b[^>]*>') AS pieces FROM pg)
), cells AS (
  SELECT *, regexp_extract_all(row_html, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]\s*>', 1) AS cs
  FROM rows_ WHERE row_no > 1
), hdr AS (
  SELECT page_id, arg_min(sym_col, row_no) AS sym_col, min(row_no) AS hdr_row FROM (
    SELECT page_id, row_no,
           list_position(list_transform(cs, lambda c: trim(regexp_replace(c, '<[^>]*>', '', 'g'), E' \t\n\r')), 'Symbol') AS sym_col
    FROM cells WHERE regexp_matches(row_html, '(?i)<th\b'))
  WHERE sym_col > 0 GROUP BY page_id
), page_syms AS (
  SELECT c.page_id, c.fetched_at, row_number() OVER (PARTITION BY c.page_id ORDER BY c.row_no) - 1 AS row_pos,
         trim(replace(replace(replace(replace(replace(replace(
              regexp_replace(c.cs[h.sym_col], '<[^>]*>', '', 'g'),
              '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', chr(39)), '&nbsp;', chr(160)), '&amp;', '&'),
              E' \t\n\r' || chr(160)) AS symbol
  FROM cells c JOIN hdr h ON c.page_id = h.page_id
  WHERE c.row_no > h.hdr_row AND regexp_matches(c.row_html, '(?i)<td\b')
), latest_page AS (
  SELECT page_id FROM pg ORDER BY fetched_at DESC, page_id DESC LIMIT 1
), uni AS (
  SELECT row_number() OVER (ORDER BY row_pos) - 1 AS pos, symbol FROM page_syms
  WHERE page_id = (SELECT page_id FROM latest_page)
    AND symbol NOT IN ('GEV', 'SOLV', 'VLTO', 'BF.B', 'BRK.B') AND symbol <> ''
),
lists AS (
  SELECT DISTINCT page_id, fetched_at, symbol FROM page_syms
  WHERE symbol NOT IN ('GEV', 'SOLV', 'VLTO', 'BF.B', 'BRK.B') AND symbol <> ''
), seq AS (
  SELECT * FROM (SELECT page_id, fetched_at, lag(page_id) OVER (ORDER BY fetched_at, page_id) AS prev_page FROM pg)
  WHERE prev_page IS NOT NULL
)
SELECT page_id, timezone('UTC', fetched_at) AS fetched_at, change, symbol FROM (
  SELECT c.page_id, c.fetched_at, 'added' AS change, c.symbol FROM lists c JOIN seq s USING (page_id)
  WHERE NOT EXISTS (SELECT 1 FROM lists p WHERE p.page_id = s.prev_page AND p.symbol = c.symbol)
  UNION ALL
  SELECT s.page_id, s.fetched_at, 'removed', p.symbol FROM seq s JOIN lists p ON p.page_id = s.prev_page
  WHERE NOT EXISTS (SELECT 1 FROM lists c WHERE c.page_id = s.page_id AND c.symbol = p.symbol))
