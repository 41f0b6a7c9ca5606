SELECT outlet_id, coalesce(outlet_name, '') AS outlet_name, coalesce(channel, 'kirana') AS outlet_type,
       city, area, coalesce(channel, 'kirana') AS channel, store_id
FROM outlet_master
