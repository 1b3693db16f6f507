SELECT customer_id, lower(nullif(regexp_replace(trim(regexp_replace(email, '\s+', ' ', 'g')), '^ | $', '', 'g'), '')) AS email, upper(nullif(regexp_replace(trim(regexp_replace(first_name, '\s+', ' ', 'g')), '^ | $', '', 'g'), '')) AS first_name, upper(nullif(regexp_replace(trim(regexp_replace(last_name, '\s+', ' ', 'g')), '^ | $', '', 'g'), '')) AS last_name
FROM shopper
