SELECT deal_id, count(*) AS flow_count, count(flow_value) AS priced_count, sum(flow_value) AS present_value
FROM $valued_flows
GROUP BY deal_id
