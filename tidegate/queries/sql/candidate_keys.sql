{{key_test pkid}}
UNION ALL {{key_test order_sn}}
UNION ALL {{key_test order_sn,item_id,model_id}}
UNION ALL {{key_test order_sn,item_id,model_id,item_sku,model_sku}}
UNION ALL {{key_test order_sn,item_id,model_id,item_sku,model_sku,synced_at}}
