SELECT pass_type, title, content, count(*) AS records FROM typed_passes WHERE is_listed GROUP BY ALL
