-- uses: framed_stars
select constellation, count(hr) as n_stars, count(*) filter (vmag <= 6.5) as n_visible
from scene_mart left join framed_stars using (constellation)
group by constellation
