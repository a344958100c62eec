-- uses: ingest_bright_stars
select delivery_id, count(*) as n_lines, count(*) - count(hr) as n_rejected,
    count(*) filter (is_ghost) as n_ghosts, count(*) filter (not is_ghost) as n_stars,
    first(hr order by vmag, hr) filter (not is_ghost and vmag is not null) as brightest_hr,
    min(vmag) filter (not is_ghost) as brightest_vmag
from raw_lines left join ingest_bright_stars using (delivery_id, line_no)
where file_kind = 'bright' group by delivery_id
