SELECT pass_type, count(*) AS records FROM typed_passes GROUP BY ALL
