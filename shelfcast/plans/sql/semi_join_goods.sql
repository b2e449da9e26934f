FROM goodsdaily WHERE goods_id IN ${listed_goods}
