select 'baily' as key_name, baily::text as key_text, 'book_entries' as only_in
from book_entries anti join crosswalk using (baily)
union
select 'baily', baily::text, 'crosswalk' from crosswalk anti join book_entries using (baily)
union
select 'constellation', constellation, 'book_entries'
from book_entries anti join figure_docs on code = constellation
union
select 'constellation', code, 'figure_docs'
from figure_docs anti join book_entries on code = constellation
union
select 'hip', hip::text, 'crosswalk'
from crosswalk anti join astrometry using (hip) where hip is not null
