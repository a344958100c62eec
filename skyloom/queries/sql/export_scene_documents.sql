-- uses: scene_mart stroke_walks
select constellation as code, name_latin as latin, name_english as english,
    stars_figure as n_figure, stars_unformed as n_unformed, n_unplaced, description,
    view_ra_deg as view_ra, view_dec_deg as view_dec, fov_deg as view_fov,
    brightest_name as brightest, brightest_vmag as brightest_v,
    nearest_name as nearest, round(nearest_pc * 10) / 10 as nearest_pc,
    farthest_name as farthest, round(farthest_pc * 10) / 10 as farthest_pc,
    count(walk)::int as n_strokes,
    string_agg(coalesce(stroke, ''), '|' order by stroke_seq) as stroke_names,
    coalesce(string_agg(walk, '|' order by stroke_seq), '') as walks
from scene_mart left join stroke_walks using (constellation)
group by all
