(replace(strftime($1::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00')
