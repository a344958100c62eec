-- uses: listed_strokes scene_mart stroke_point_mart
select 'seed' as layer, 'book_entries' as table_name, count(*) as n_rows from book_entries
union all select 'seed', 'placements', count(*) from placements
union all select 'seed', 'greek_letters', count(*) from greek_letters
union all select 'seed', 'constellations', count(*) from figure_docs
union all select 'seed', 'strokes', count(*) from listed_strokes
union all select 'seed', 'stroke_points', count(*) from flatten_figures
union all select 'gold', 'star_mart', count(*) from star_mart
union all select 'gold', 'member_mart', count(*) from member_mart
union all select 'gold', 'scene_mart', count(*) from scene_mart
union all select 'gold', 'stroke_point_mart', count(*) from stroke_point_mart
