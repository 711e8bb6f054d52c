WITH typed AS (
  SELECT seq,
         upper(trim(stock_id)) AS stock_id,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
              THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS date,
         CASE WHEN CAST(open AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE open END AS open,
         CASE WHEN CAST(high AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE high END AS high,
         CASE WHEN CAST(low AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE low END AS low,
         CASE WHEN CAST(close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE close END AS close,
         CAST(trunc(CASE WHEN CAST(volume AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE volume END) AS BIGINT) AS volume,
         CASE WHEN CAST(adj_close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE adj_close END AS adj_close,
         source,
         landed_at
  FROM bar_feed
),
cur AS (
  SELECT stock_id, date, open, high, low, close, volume, adj_close
  FROM (SELECT *, row_number() OVER (PARTITION BY stock_id, date ORDER BY seq DESC) AS rn
        FROM typed WHERE date IS NOT NULL)
  WHERE rn = 1
),
pg AS (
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
)
SELECT stock_id, date, open, high, low, close, volume FROM cur WHERE stock_id IN (SELECT symbol FROM uni)
