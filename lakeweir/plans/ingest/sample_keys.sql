SELECT id, date1, integer1, char36, md5(concat_ws('|', 42, id, date1, integer1, char36)) AS draw,
       row_number() OVER (ORDER BY draw)::INT AS pick_no
FROM src_composite
QUALIFY pick_no <= 50
