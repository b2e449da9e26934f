SELECT goods_id, if(goods_season = 0, 1e0, 0) AS season_0, if(goods_season = 1, 1e0, 0) AS season_1,
       if(goods_season = 2, 1e0, 0) AS season_2, if(goods_season = 3, 1e0, 0) AS season_3,
       if(goods_season = 4, 1e0, 0) AS season_4
FROM goodsinfo
