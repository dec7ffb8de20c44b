-- Each sound file's plumes by density class and by satellite.
SELECT file_id, dimension, label, sum(plumes)::BIGINT AS plumes
FROM (SELECT file_id, 'density' AS dimension, density_class AS label, 1 AS plumes FROM smoke_plume_records
      UNION ALL SELECT file_id, 'satellite', satellite, 1 FROM smoke_plume_records WHERE satellite IS NOT NULL
      UNION ALL SELECT file_id, 'density', unnest(['Light', 'Medium', 'Dense']), 0 FROM smoke_file_facts
                WHERE NOT failed)
GROUP BY ALL
