SELECT outlet_id, outlet_type, channel AS old_channel, outlet_type AS channel,
       channel IS DISTINCT FROM outlet_type AS changed
FROM outlet_master
