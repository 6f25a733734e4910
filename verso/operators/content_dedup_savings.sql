-- Logical versus stored bytes per repository under content addressing.
with f as (select distinct * from file_changes), b as (select distinct blob_sha, size from blobs),
per as (
  select f.repo, f.blob_sha, count(*) as n, any_value(b.size) as size
  from f left join b using (blob_sha) where f.blob_sha is not null group by f.repo, f.blob_sha
)
select repo, sum(n) as changes, count(*) as distinct_blobs, sum(n * coalesce(size, 0)) as logical_bytes,
  sum(coalesce(size, 0)) as stored_bytes, sum(case when size is null then n else 0 end) as missing
from per group by repo
