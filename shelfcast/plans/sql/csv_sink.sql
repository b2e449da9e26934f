FROM goodsinfo
