if(regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day >= '0001', try_cast(day AS DATE), NULL)
