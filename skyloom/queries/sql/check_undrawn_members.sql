-- uses: flatten_figures
select baily, constellation, seq
from book_entries anti join flatten_figures using (constellation, seq)
where member_type = 'figure'
