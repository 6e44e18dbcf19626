SELECT path, string_split(path, '/')[-1] AS source_file
FROM notice_files AS f
WHERE ends_with(path, '.xml')
  AND NOT EXISTS (SELECT 1 FROM notices AS n WHERE n.source_file = string_split(f.path, '/')[-1])
