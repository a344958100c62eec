-- uses: seam_scan
with turned as (
    select *, (select ra_deg from seam_scan where is_best) as seam_ra from member_mart where is_placed
), offsets as (
    select *, (ra_deg - seam_ra) % 360 as east from turned
)
select baily, constellation, seam_ra, if(east < 0, -east, 360 - east) as x, dec_deg as y from offsets
