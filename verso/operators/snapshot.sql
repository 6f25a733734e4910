-- Live tree at every ref head: walk parent links, let the greatest generation decide per path.
with recursive c as (select distinct * from commits),
f as (select distinct * from file_changes),
b as (select distinct blob_sha, size from blobs),
reach(repo, ref, commit_sha, distance) as (
  select r.repo, r.ref, c.commit_sha, 0 from (select distinct * from refs) r join c on c.commit_sha = r.head_sha
  union all
  select reach.repo, reach.ref, p.commit_sha, reach.distance + 1
  from reach join c on c.commit_sha = reach.commit_sha join c p on p.commit_sha = c.parent_sha
),
vis as (
  select reach.repo, reach.ref, f.path, f.mode, f.blob_sha, f.commit_sha, c.generation, reach.distance
  from reach join f on f.commit_sha = reach.commit_sha join c on c.commit_sha = f.commit_sha
),
dec as (select *, row_number() over (partition by repo, ref, path order by generation desc, distance) rn from vis)
select d.repo, d.ref, d.path, d.mode, d.blob_sha, b.size, d.commit_sha
from dec d left join b using (blob_sha)
where rn = 1 and d.blob_sha is not null
