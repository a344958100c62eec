-- uses: listed_strokes
with cells (table_name, column_name, row_key, value) as (
    select 'astrometry', 'hd', hip::text, hd::text from astrometry
    union all select 'book_entries', 'latin', baily::text, latin from book_entries
    union all select 'book_entries', 'english', baily::text, english from book_entries
    union all select 'book_entries', 'caption', baily::text, caption from book_entries
    union all select 'placements', 'note', baily::text, note from placements
    union all select 'figure_docs', 'name_latin', code, name_latin from figure_docs
    union all select 'figure_docs', 'name_english', code, name_english from figure_docs
    union all select 'figure_docs', 'stars_figure', code, stars_figure::text from figure_docs
    union all select 'figure_docs', 'stars_unformed', code, stars_unformed::text from figure_docs
    union all select 'figure_docs', 'description', code, description from figure_docs
    union all select 'figure_docs', 'stroke.name', constellation, drawn.name from listed_strokes
    union all select 'figure_docs', 'stroke.comment', constellation, drawn.comment from listed_strokes
)
select table_name, column_name, row_key, if(value is null, 'null', 'blank') as problem, count(*) as n
from cells
where value is null
    or column_name = 'caption' and value = ''
    or column_name in ('latin', 'english', 'note') and regexp_full_match(value, '[\t-\r\x{85}\p{Z}]*')
group by all
